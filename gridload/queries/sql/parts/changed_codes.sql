SELECT domain, code FROM code_value
WHERE updated_at > coalesce((SELECT cursor_ts FROM {{current_watermarks}} WHERE watermark_name = 'DAILY/CODE_VALUE'), to_timestamp(0))
