SELECT stem, code, name, false AS is_new FROM stored_dimensions
UNION ALL
SELECT stem, code, name, true FROM {{dimensions}} ANTI JOIN stored_dimensions USING (stem, code)
