list_transform([borough, zone, service_zone], lambda text: list_aggregate(
    list_transform(string_split(trim(text, ' '), ' '), lambda word: upper(word[1:1]) || lower(word[2:])),
    'string_agg', ' '))
