SELECT well_id, mnemonic, descr, unit, coalesce(CAST(value AS VARCHAR), '') AS value_text FROM well_headers
