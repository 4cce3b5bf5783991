SELECT * FROM profile_report
