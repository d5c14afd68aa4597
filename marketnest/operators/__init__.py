"""Domain-free DataFrame operators: filters, embeds, child attachment and nesting."""
