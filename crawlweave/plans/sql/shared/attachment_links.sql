-- The facebook attachments that give a media link.
SELECT *, if(video_url <> '', 'video', 'image') AS media_type, if(video_url <> '', video_url, url) AS media_url
FROM attachment_objects
WHERE platform = 'facebook' AND (video_url <> '' OR (lower(type) IN ('photo', 'image') AND url <> ''))
