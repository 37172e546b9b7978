"""Classification of free-text defect reasons into categories with remediations."""
