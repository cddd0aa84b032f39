-- uses: pool_events
SELECT r.rule_no, r.metric_name, count(e.line_no) AS "matched", count(*) FILTER (e.rule_no = r.rule_no) AS decided,
       count(*) FILTER (e.rule_no < r.rule_no) AS shadowed
FROM reason_rules r LEFT JOIN pool_events e ON e.kind = 'invalid' AND contains(e.content, r.needle)
GROUP BY r.rule_no, r.metric_name
