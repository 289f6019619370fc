from panelmill.cli import main

main()
