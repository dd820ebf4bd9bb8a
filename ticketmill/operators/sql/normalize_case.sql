SELECT * REPLACE (
    upper(agency) AS agency,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(borough, ' ')], ' ') AS borough,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(intake_channel, ' ')], ' ') AS intake_channel,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(city, ' ')], ' ') AS city)
FROM {nullify_placeholders}
