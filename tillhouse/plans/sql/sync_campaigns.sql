-- The backfill of the raw table as it stands after all changes.
WITH counted AS (
    SELECT *, 1 AS copies FROM marketing_campaign_raw
    UNION ALL
    SELECT campaign.*, if(change_action = 'INSERT', 1, -1) FROM raw_changes
    WHERE entity = 'campaign'
), marketing_campaign_raw AS (
    SELECT * EXCLUDE copies FROM counted GROUP BY ALL HAVING sum(copies) > 0
)
FROM {{backfill_campaigns}}
