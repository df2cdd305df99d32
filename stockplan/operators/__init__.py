"""DataFrame operators over a daily sales panel (``date, store, item, sales``)."""
