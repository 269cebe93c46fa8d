SELECT reader_role, campaign.* REPLACE (if(sees_budgets, budget, NULL) AS budget)
FROM {{backfill_campaigns}} AS campaign, {{parts/roles}}
