"""Class labels for URL classification."""

PHISHING = 0
LEGITIMATE = 1
LABELS = (PHISHING, LEGITIMATE)

# Class names as they appear in reports.
CLASS_NAMES = {PHISHING: "Phishing (0)", LEGITIMATE: "Legit (1)"}
