"""Document quality scoring based on text features and host-level statistics."""
