"""The analyst report, its components, and its metrics under alternative scopes and settings."""
