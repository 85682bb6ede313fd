WITH messages AS (
    SELECT b.branch_id, branch_email AS recipient, 'Weekly report for ' || d.branch_name AS subject,
        strftime({run_date}, '%d.%m.%Y') || ' - ' || strftime({run_date} - 105, '%d.%m.%Y') AS period,
        list_transform(
            ['Branch report for %s.csv', '%s branch summary graph.png', '%s branch member activity.csv'],
            lambda name: replace(name, '%s', coalesce(b.branch_name, 'None'))
        ) AS attachments
    FROM branch_directory d
    JOIN branches b ON b.branch_id = d.id
    WHERE d.branch_name IS NOT NULL AND branch_email IS NOT NULL
        AND (branch_type IS NULL OR branch_type NOT IN (1, 7, 9))
        AND d.id IN (SELECT branch_id FROM {counted_events})
)
SELECT branch_id, recipient, subject, period,
    '<p>Attached are your branch''s attendance and progress figures for ' || period || '.</p>'
        || '<p>Members who have moved appear under their present branch, with all their activity.</p>' AS body,
    attachments, list_transform(attachments, lambda name: {run_date}::VARCHAR || ' ' || name) AS archive_keys
FROM messages
