WITH measured AS (
    SELECT Height_Inches AS h, Weight_Pounds AS w FROM body_metrics
    WHERE NOT isnan(Height_Inches) AND NOT isnan(Weight_Pounds)
), means AS (SELECT avg(h) AS mh, avg(w) AS mw FROM measured
), sums AS (
    SELECT count(*) AS n, min(mh) AS mh, min(mw) AS mw, sum((h - mh) * (w - mw)) AS hw,
           nullif(sum((h - mh) ** 2), 0) AS hh, nullif(sum((w - mw) ** 2), 0) AS ww
    FROM measured, means
)
SELECT n AS measurements, hw / hh AS slope, mw - hw / hh * mh AS intercept, hw * hw / hh / ww AS r_squared FROM sums
