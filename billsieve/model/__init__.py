"""Binary classifier that labels line items as loss or no loss."""
