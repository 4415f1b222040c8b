SELECT * EXCLUDE (is_done) FROM {{wanted_requests}} WHERE NOT is_done
