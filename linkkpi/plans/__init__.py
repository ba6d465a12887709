"""Load, refresh and runnable jobs built from the operators."""
