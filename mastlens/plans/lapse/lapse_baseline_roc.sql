-- uses: filled_panel
SELECT *, tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr, tp / (tp + fp) AS precision_score,
       (tp + tn) / (tp + fp + tn + fn) AS accuracy
FROM (
    SELECT DISTINCT threshold,
           count(*) FILTER (lapsed) OVER at_least AS tp, count(*) FILTER (NOT lapsed) OVER at_least AS fp,
           count(*) FILTER (NOT lapsed) OVER () - fp AS tn, count(*) FILTER (lapsed) OVER () - tp AS fn
    FROM (SELECT m1_vol_broadband - m0_vol_broadband AS threshold, app_lapse = 1 AS lapsed FROM filled_panel)
    WINDOW at_least AS (ORDER BY threshold DESC)
)
