-- uses: compliance_findings
SELECT * FROM compliance_findings WHERE kind = 'broker_without_contact'
