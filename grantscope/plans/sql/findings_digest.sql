-- uses: compliance_findings
SELECT 'Notification of SCM Governance Problems and Changes' AS subject, count(*) AS finding_count,
    count(*) FILTER (kind = 'product_without_contact') AS products_without_contact,
    count(*) FILTER (kind = 'broker_without_contact') AS brokers_without_contact,
    count(*) FILTER (kind = 'project_retired') AS projects_retired,
    concat_ws(chr(10),
        '<p>Hello,</p>', '<p>The latest access review needs your attention on these points:</p>', '<ul>',
        string_agg(
            '<li>' || message.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
                .replace('"', '&quot;').replace('''', '&#x27;') || '</li>',
            chr(10) ORDER BY kind, broker_family, product, project),
        '</ul>', '<p>Thank you,<br>the access review team</p>'
    ) AS body
FROM compliance_findings
HAVING count(*) > 0
