SELECT DISTINCT id, case_number FROM cases
