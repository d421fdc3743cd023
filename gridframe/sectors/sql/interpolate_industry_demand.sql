WITH ends AS (
    SELECT key_a AS product, region_code, 'y' || heading[-4:] AS period,
           arg_min(amount * if(contains(unit_name, 'kt'), -1000, -1) / 8760, cell_id) AS amount
    FROM {{regional_numbers}} WHERE sheet = 'industry_demand' AND heading IN ('output_2030', 'output_2050') GROUP BY ALL
)
SELECT *, false AS interpolated FROM ends
UNION ALL
SELECT product, region_code, 'y2040', avg(amount), true FROM ends GROUP BY product, region_code HAVING count(*) = 2
