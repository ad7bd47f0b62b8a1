"""Star schema modelling of raw rows: naming conventions, dimensions, facts and topic marts.

Functions here take raw tables unioned into one DataFrame: `source_dataset_id`, a `<stem>_key` and a
`<stem>_label` column per dimension (null where a dataset lacks it), `value` and `loaded_at`.
"""
