-- Every finite measure of the vehicle files, once.
SELECT * FROM (UNPIVOT (SELECT DISTINCT * FROM ev_profiles)
    ON fixed_charge, charge_power, battery, trip_demand, eff_in, eff_out, connected INTO NAME measure VALUE reading)
WHERE isfinite(reading)
