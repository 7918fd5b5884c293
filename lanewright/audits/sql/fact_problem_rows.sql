SELECT * FROM raw_problem_lists__on__build_fact_load
