SELECT DISTINCT * FROM marketing_campaign_raw WHERE COLUMNS(*) IS NOT NULL
