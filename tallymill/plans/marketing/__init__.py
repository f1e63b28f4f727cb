"""Marketing attribution: the source channel and acquisition cost of leads and deals."""
