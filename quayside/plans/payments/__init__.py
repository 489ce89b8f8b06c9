"""Payment analytics: user profiles, risk scores, fraud models and rings of linked accounts."""
