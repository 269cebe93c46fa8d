SELECT * REPLACE ('XXX-XXX-' || right(contact_info, 4) AS contact_info) FROM {{backfill_stores}}
