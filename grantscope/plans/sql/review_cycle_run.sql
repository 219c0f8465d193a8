-- uses: reconcile_and_purge_accounts, purge_accounts as accounts, entitlement_report, review_feed
SELECT broker,
    (SELECT count(*) FROM reconcile_and_purge_accounts x
        WHERE x.broker = b.broker AND action = 'disable') AS accounts_disabled,
    (SELECT count(*) FROM reconcile_and_purge_accounts x
        WHERE x.broker = b.broker AND action = 'purge') AS accounts_purged,
    (SELECT count(*) FROM entitlement_report x WHERE x.broker = b.broker) AS entitlements_read,
    (SELECT count(project) FROM stored_feed x
        WHERE x.broker = b.broker AND application = 'SCM') AS feed_deleted,
    (SELECT count(*) FROM review_feed x WHERE x.broker = b.broker) AS feed_inserted
FROM brokers b
