(SELECT stem, code, max(label) AS name FROM {{codes}} GROUP BY ALL)
