-- The site mart in long form, each value beside the quartiles of its measure.
-- uses: site_coverage_mart
SELECT site_id, measure, value,
       quantile_cont(value, 0.25) OVER all_sites AS q25,
       quantile_cont(value, 0.50) OVER all_sites AS q50,
       quantile_cont(value, 0.75) OVER all_sites AS q75,
       list_position(['out_active', 'total_rev_out', 'revenue_total', 'demand_forecast', 'total_rech', 'pop'],
                     measure) AS fence_no
FROM (
    UNPIVOT site_coverage_mart ON COLUMNS(* EXCLUDE (site_id, regional, kabupaten, archetype))
    INTO NAME measure VALUE value
)
WINDOW all_sites AS (PARTITION BY measure)
