"""Sources and sinks: raw tables, topic decoding, change-feed routing and keyed writes."""
