-- uses: campaign_scope
SELECT DISTINCT format('Product:{}/Broker:{}/Project:{}', product, broker, project) AS short_label,
    concat('Product: ' || product, '/Broker: ' || broker, '/Project: ' || project) AS full_label
FROM (
    SELECT *, substr(rtrim(entitlement_attributes, ' '), 9) AS written,
        if(written = '', 'Unknown', written) AS product
    FROM campaign_scope
)
