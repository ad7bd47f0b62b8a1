freq_key, unit_key, sex_key, age_key, cause_key, care_type_key, geo_key, time_key
