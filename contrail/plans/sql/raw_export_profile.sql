-- Per export file: data rows, short rows, rows missing delays, and whether row 1 is the header.
SELECT src_file,
       count(*) FILTER (WHERE src_row <> 1) AS data_rows,
       count(*) FILTER (WHERE src_row <> 1 AND distance IS NULL) AS short_rows,
       count(*) FILTER (WHERE src_row <> 1 AND (dep_delay IS NULL OR dep_delay = '')) AS no_dep_delay,
       count(*) FILTER (WHERE src_row <> 1 AND (arr_delay IS NULL OR arr_delay = '')) AS no_arr_delay,
       coalesce(bool_or(src_row = 1
              AND year IS NOT DISTINCT FROM 'YEAR'
              AND quarter IS NOT DISTINCT FROM 'QUARTER'
              AND month IS NOT DISTINCT FROM 'MONTH'
              AND day_of_month IS NOT DISTINCT FROM 'DAY_OF_MONTH'
              AND day_of_week IS NOT DISTINCT FROM 'DAY_OF_WEEK'
              AND fl_date IS NOT DISTINCT FROM 'FL_DATE'
              AND unique_carrier IS NOT DISTINCT FROM 'UNIQUE_CARRIER'
              AND airline_id IS NOT DISTINCT FROM 'AIRLINE_ID'
              AND carrier IS NOT DISTINCT FROM 'CARRIER'
              AND tail_num IS NOT DISTINCT FROM 'TAIL_NUM'
              AND fl_num IS NOT DISTINCT FROM 'FL_NUM'
              AND origin IS NOT DISTINCT FROM 'ORIGIN'
              AND origin_city_name IS NOT DISTINCT FROM 'ORIGIN_CITY_NAME'
              AND origin_state IS NOT DISTINCT FROM 'ORIGIN_STATE'
              AND origin_state_fips IS NOT DISTINCT FROM 'ORIGIN_STATE_FIPS'
              AND origin_state_name IS NOT DISTINCT FROM 'ORIGIN_STATE_NAME'
              AND origin_wac IS NOT DISTINCT FROM 'ORIGIN_WAC'
              AND dest IS NOT DISTINCT FROM 'DEST'
              AND dest_city_name IS NOT DISTINCT FROM 'DEST_CITY_NAME'
              AND dest_state IS NOT DISTINCT FROM 'DEST_STATE'
              AND dest_state_fips IS NOT DISTINCT FROM 'DEST_STATE_FIPS'
              AND dest_state_name IS NOT DISTINCT FROM 'DEST_STATE_NAME'
              AND crs_dep_time IS NOT DISTINCT FROM 'CRS_DEP_TIME'
              AND dep_time IS NOT DISTINCT FROM 'DEP_TIME'
              AND dep_time_blk IS NOT DISTINCT FROM 'DEP_TIME_BLK'
              AND dep_delay IS NOT DISTINCT FROM 'DEP_DELAY'
              AND dep_delay_new IS NOT DISTINCT FROM 'DEP_DELAY_NEW'
              AND dep_del15 IS NOT DISTINCT FROM 'DEP_DEL15'
              AND taxi_out IS NOT DISTINCT FROM 'TAXI_OUT'
              AND wheels_off IS NOT DISTINCT FROM 'WHEELS_OFF'
              AND wheels_on IS NOT DISTINCT FROM 'WHEELS_ON'
              AND taxi_in IS NOT DISTINCT FROM 'TAXI_IN'
              AND crs_arr_time IS NOT DISTINCT FROM 'CRS_ARR_TIME'
              AND arr_time_blk IS NOT DISTINCT FROM 'ARR_TIME_BLK'
              AND arr_time IS NOT DISTINCT FROM 'ARR_TIME'
              AND arr_delay_new IS NOT DISTINCT FROM 'ARR_DELAY_NEW'
              AND arr_delay IS NOT DISTINCT FROM 'ARR_DELAY'
              AND cancelled IS NOT DISTINCT FROM 'CANCELLED'
              AND diverted IS NOT DISTINCT FROM 'DIVERTED'
              AND distance IS NOT DISTINCT FROM 'DISTANCE'), false) AS header_ok
FROM ontime_export
GROUP BY src_file
