-- The weight of evidence of the lead-time bins.
-- uses: bookings, lead_categories
WITH bins AS (
    SELECT position, date_diff_category AS bin FROM lead_categories
    UNION ALL VALUES (5, 'Missing'), (6, 'Total')
), placed AS (
    SELECT unnest([coalesce(position, 5), 6]) AS position, noshow
    FROM bookings
    LEFT JOIN lead_categories ON lead_days BETWEEN shortest AND longest
), counts AS (
    SELECT position, bin, count(noshow) AS n, count(*) FILTER (noshow = 1) AS noshows,
           count(*) FILTER (noshow = 0) AS others
    FROM bins LEFT JOIN placed USING (position)
    GROUP BY ALL
), shares AS (
    SELECT *, noshows / nullif(max(noshows) OVER (), 0) AS a,
           others / nullif(max(others) OVER (), 0) AS b,
           ln(nullif(a, 0) / nullif(b, 0)) AS woe
    FROM counts
)
SELECT position, bin, n AS bookings, noshows, others,
       if(position = 6, n, sum(n) OVER (ORDER BY position))::BIGINT AS cum_bookings,
       if(position = 6, noshows, sum(noshows) OVER (ORDER BY position))::BIGINT AS cum_noshows,
       n / nullif(max(n) OVER (), 0) AS share, noshows / nullif(n, 0) AS noshow_rate,
       noshows / nullif(others, 0) AS odds, ln(nullif(odds, 0)) AS log_odds, woe,
       if(position = 6, coalesce(sum((a - b) * woe) FILTER (position < 6) OVER (), 0),
          (a - b) * woe) AS iv
FROM shares
