"""Drug name jobs: change detection, entity resolution and relationships between drugs."""
