SELECT source_dataset_id, stem, code, count(*) AS failing_rows
FROM {{codes}} ANTI JOIN stored_dimensions USING (stem, code)
GROUP BY ALL
