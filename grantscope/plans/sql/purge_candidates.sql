-- uses: reconcile_and_purge_accounts
SELECT * EXCLUDE (action) FROM reconcile_and_purge_accounts WHERE action = 'purge'
