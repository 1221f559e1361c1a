"""Config-driven mapping of raw payloads to flat, typed post records."""
