SELECT * FROM {channel_trends}
