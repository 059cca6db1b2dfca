SELECT * FROM {{repaired_actions | lake_rows}}
