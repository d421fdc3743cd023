SELECT * EXCLUDE (data_year) FROM {{yearly_regional_facts}} WHERE data_year = 2020
