SELECT delivery_id,
       CASE WHEN coalesce(len(json_keys(envelope)), 0) = 0 THEN 'no_body'
            WHEN coalesce(len(json_keys(envelope, '$.message')), 0) = 0 THEN 'no_message'
            WHEN coalesce(encoded, '') = '' THEN 'no_data'
            WHEN event IS NULL THEN 'undecodable'
            WHEN coalesce(cardinality(context), 0) = 0 THEN 'no_event_data' END AS reject_reason,
       message_id,
       if(reject_reason IS NULL AND json_type(event, '$.timestamp') = 'VARCHAR', event ->> '$.timestamp', NULL)
           AS event_time,
       context['crawl_id'] AS crawl_id, context['snapshot_id'] AS snapshot_id, context['gcs_path'] AS gcs_path,
       context['platform'] AS platform, context['competitor'] AS competitor, context['brand'] AS brand,
       context['category'] AS category
FROM decoded
