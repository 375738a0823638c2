SELECT parcel, inspection_date, inspection_result, violation,
       coalesce(list_sort(list_distinct(string_split(violation, ' :: '))), []) AS tokens,
       coalesce(len(list_distinct(string_split(violation, ' :: '))), 0)::INTEGER AS n_tokens
FROM clean_inspections
