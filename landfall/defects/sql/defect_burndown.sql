SELECT coalesce(owner, 'unassigned') AS owner, report_date,
       count(*) FILTER (date_raised = report_date) AS raised, count(*) FILTER (closes = report_date) AS closed,
       count(*) FILTER (date_raised <= report_date) - count(*) FILTER (closes <= report_date) AS backlog,
       (report_date - min(date_raised)
           FILTER (date_raised <= report_date AND (closes <= report_date) IS NOT TRUE))::INTEGER
           AS oldest_days
FROM (
    SELECT *, DATE '2026-06-01' + unnest(range(20))::INTEGER AS report_date,
           CASE WHEN is_closed THEN if(date_resolved >= date_raised, date_resolved, date_raised) END AS closes
    FROM tickets
    WHERE is_blocking AND date_raised IS NOT NULL
)
GROUP BY 1, 2
