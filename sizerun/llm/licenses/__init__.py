"""Template-based detection of license notices in documents."""
