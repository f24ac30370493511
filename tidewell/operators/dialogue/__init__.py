"""Event log analytics for a form-filling assistant."""
