SELECT * FROM scd2_single_run
