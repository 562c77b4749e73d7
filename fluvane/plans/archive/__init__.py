"""Case reports: school cases, outbreaks in institutions, and cases by age."""
