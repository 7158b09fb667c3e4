"""Sources: the landing bucket's listing and content, CSV records and fields, typed loads."""
