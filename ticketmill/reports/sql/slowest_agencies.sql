SELECT (row_number() OVER (ORDER BY median_response_time_hours DESC NULLS LAST, agency NULLS LAST,
                                    complaint_type NULLS LAST))::INTEGER AS rank_no,
       agency, complaint_type, month, closed_count, median_response_time_hours
FROM {well_used_pairs}
