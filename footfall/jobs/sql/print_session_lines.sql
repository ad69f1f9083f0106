SELECT user_id, session_start_time,
    'SessionResult{userId=''' || user_id
    || ''', totalClicks=' || coalesce(total_clicks::VARCHAR, 'null')
    || ', sessionStartTime='
    || regexp_replace(strftime(session_start_time, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', '')
    || '}' AS line
FROM session_results
