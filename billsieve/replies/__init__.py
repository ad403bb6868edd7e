"""Generate language model replies and convert them to invoice documents."""
