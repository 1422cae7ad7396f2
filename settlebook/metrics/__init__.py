"""The governed metrics and the business questions built on them."""
