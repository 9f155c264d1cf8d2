"""In-app purchase lapse (churn) prediction: features, class balancing, the classifier and campaign segments."""
