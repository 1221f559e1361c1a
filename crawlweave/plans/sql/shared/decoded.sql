-- Each delivery with its envelope and its event, null where they are no JSON objects.
SELECT delivery_id, received_at, try_cast(body AS JSON) AS envelope,
       if(json_type(envelope, '$.message.messageId') = 'VARCHAR', envelope ->> '$.message.messageId', NULL)
           AS message_id,
       if(json_type(envelope, '$.message.data') = 'VARCHAR', envelope ->> '$.message.data', NULL) AS encoded,
       try_cast(try(decode(from_base64(encoded))) AS JSON) AS content,
       if(json_type(content) = 'OBJECT', content, NULL) AS event,
       map_from_entries(list_transform(
           json_keys(event, '$.data'),
           lambda key: (key, if(json_type(event, '$.data.' || key) = 'VARCHAR', event ->> ('$.data.' || key), NULL))
       )) AS context
FROM push_envelopes
