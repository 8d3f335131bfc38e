-- uses: record_upsert
SELECT row_key, col_family, qualifier, cell_value, start_key AS region_start
FROM record_upsert ASOF JOIN store_regions ON row_key >= start_key
