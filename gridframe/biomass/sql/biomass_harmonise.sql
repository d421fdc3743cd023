SELECT * EXCLUDE (data_year) FROM {{biomass_yearly_facts}} WHERE data_year = 2020 OR stage = 'biomass_cantonal'
