-- The pool events with their metric and the rule that decided it.
-- uses: stamped_lines
WITH decided AS (
    SELECT l.node_id, l.file_path, l.line_no, min(r.rule_no) AS rule_no
    FROM stamped_lines l JOIN reason_rules r ON l.kind = 'invalid' AND contains(l.content, r.needle)
    GROUP BY ALL
), labelled AS (
    SELECT l.*, rule_no, r.needle,
           CASE WHEN kind = 'invalid' THEN coalesce(r.metric_name, 'invalidation_other')
                ELSE 'mempool_' || kind END AS metric_name
    FROM stamped_lines l LEFT JOIN decided USING (node_id, file_path, line_no) LEFT JOIN reason_rules r USING (rule_no)
    WHERE kind IS NOT NULL
)
SELECT *, split_part(metric_name, '_', 1) AS metric_category FROM labelled
