SELECT reader_role, store.* REPLACE (
    if(sees_contacts, contact_info, 'XXX-XXX-' || right(contact_info, 4)) AS contact_info
)
FROM {{backfill_stores}} AS store, {{parts/roles}}
