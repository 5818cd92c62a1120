"""Entity resolution for streets and lights."""
