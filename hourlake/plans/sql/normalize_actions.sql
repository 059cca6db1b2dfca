SELECT * EXCLUDE (source) FROM {{raw_actions | without_markers | typed_actions}}
