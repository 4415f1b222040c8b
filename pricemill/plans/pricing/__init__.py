"""Price analytics for packs, drugs and pharmacies."""
