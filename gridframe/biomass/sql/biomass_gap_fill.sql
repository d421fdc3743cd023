SELECT * EXCLUDE (data_year) FROM {{yearly_gap_facts}} WHERE data_year = 2020
